-- Model tables from the raw exports (DuckDB): line checks, cleaned rows,
-- current receipt states and the typed fact and user tables.  Queries
-- append their own common table expressions and final SELECT.
WITH
receipt_classified AS (
  SELECT exported_at, doc,
         CASE WHEN doc IS NULL OR regexp_matches(doc, '^\s*$') THEN 'blank'
              WHEN NOT json_valid(doc) THEN 'unparsable'
              WHEN json_type(doc) <> 'OBJECT' THEN 'unparsable'
              WHEN coalesce(json_type(doc, '$._id."$oid"'), '') <> 'VARCHAR' THEN 'missing_id'
              ELSE 'valid' END AS line_status
  FROM receipt_docs),
receipt_valid AS (
  SELECT exported_at, doc FROM receipt_classified WHERE line_status = 'valid'),
user_classified AS (
  SELECT exported_at, doc,
         CASE WHEN doc IS NULL OR regexp_matches(doc, '^\s*$') THEN 'blank'
              WHEN NOT json_valid(doc) THEN 'unparsable'
              WHEN json_type(doc) <> 'OBJECT' THEN 'unparsable'
              WHEN coalesce(json_type(doc, '$._id."$oid"'), '') <> 'VARCHAR' THEN 'missing_id'
              ELSE 'valid' END AS line_status
  FROM user_docs),
user_valid AS (
  SELECT exported_at, doc FROM user_classified WHERE line_status = 'valid'),
brand_classified AS (
  SELECT exported_at, doc,
         CASE WHEN doc IS NULL OR regexp_matches(doc, '^\s*$') THEN 'blank'
              WHEN NOT json_valid(doc) THEN 'unparsable'
              WHEN json_type(doc) <> 'OBJECT' THEN 'unparsable'
              WHEN coalesce(json_type(doc, '$._id."$oid"'), '') <> 'VARCHAR' THEN 'missing_id'
              ELSE 'valid' END AS line_status
  FROM brand_docs),
clean_receipts_x AS (
  SELECT exported_at, doc,
    json_extract_string(doc, '$._id."$oid"') AS _id,
    CASE WHEN json_type(doc, '$.createDate."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract_string(doc, '$.createDate."$date"') AS DOUBLE) AS BIGINT) * 1000) END AS createDate,
    CASE WHEN json_type(doc, '$.dateScanned."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract_string(doc, '$.dateScanned."$date"') AS DOUBLE) AS BIGINT) * 1000) END AS dateScanned,
    CASE WHEN json_type(doc, '$.finishedDate."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract_string(doc, '$.finishedDate."$date"') AS DOUBLE) AS BIGINT) * 1000) END AS finishedDate,
    CASE WHEN json_type(doc, '$.modifyDate."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract_string(doc, '$.modifyDate."$date"') AS DOUBLE) AS BIGINT) * 1000) END AS modifyDate,
    CASE WHEN json_type(doc, '$.pointsAwardedDate."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract_string(doc, '$.pointsAwardedDate."$date"') AS DOUBLE) AS BIGINT) * 1000) END AS pointsAwardedDate,
    CASE WHEN json_type(doc, '$.purchaseDate."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract_string(doc, '$.purchaseDate."$date"') AS DOUBLE) AS BIGINT) * 1000) END AS purchaseDate,
    CASE WHEN json_type(doc, '$.bonusPointsEarned') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(doc, '$.bonusPointsEarned') AS DECIMAL(38,10))
         WHEN json_type(doc, '$.bonusPointsEarned') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(doc, '$.bonusPointsEarned')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(doc, '$.bonusPointsEarned')) AS DECIMAL(38,10)) END AS bonusPointsEarned,
    CASE WHEN json_type(doc, '$.pointsEarned') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(doc, '$.pointsEarned') AS DECIMAL(38,10))
         WHEN json_type(doc, '$.pointsEarned') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(doc, '$.pointsEarned')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(doc, '$.pointsEarned')) AS DECIMAL(38,10)) END AS pointsEarned,
    CASE WHEN json_type(doc, '$.purchasedItemCount') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(doc, '$.purchasedItemCount') AS DECIMAL(38,10))
         WHEN json_type(doc, '$.purchasedItemCount') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(doc, '$.purchasedItemCount')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(doc, '$.purchasedItemCount')) AS DECIMAL(38,10)) END AS purchasedItemCount,
    CASE WHEN json_type(doc, '$.totalSpent') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(doc, '$.totalSpent') AS DECIMAL(38,10))
         WHEN json_type(doc, '$.totalSpent') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(doc, '$.totalSpent')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(doc, '$.totalSpent')) AS DECIMAL(38,10)) END AS totalSpent,
    CASE WHEN json_type(doc, '$.rewardsReceiptStatus') = 'VARCHAR' THEN json_extract_string(doc, '$.rewardsReceiptStatus') END AS rewardsReceiptStatus,
    CASE WHEN json_type(doc, '$.userId') = 'VARCHAR' THEN json_extract_string(doc, '$.userId') END AS userId,
    CASE WHEN json_type(doc, '$.bonusPointsEarnedReason') IS NULL THEN 'UNKNOWN' WHEN json_type(doc, '$.bonusPointsEarnedReason') = 'VARCHAR' THEN json_extract_string(doc, '$.bonusPointsEarnedReason') END AS bonusPointsEarnedReason
  FROM receipt_valid),
item_slots AS (
  SELECT exported_at, doc, json_extract_string(doc, '$._id."$oid"') AS receipt_id,
         unnest(range(CASE WHEN json_type(doc, '$.rewardsReceiptItemList') = 'ARRAY'
                           THEN CAST(json_array_length(doc, '$.rewardsReceiptItemList') AS BIGINT) ELSE 0 END)) AS item_pos
  FROM receipt_valid),
item_values AS (
  SELECT exported_at, doc, receipt_id, CAST(item_pos AS INTEGER) AS item_pos,
         json_extract(doc, '$.rewardsReceiptItemList[' || item_pos || ']') AS item
  FROM item_slots),
clean_items_x AS (
  SELECT exported_at, doc, receipt_id, item_pos,
    CASE WHEN json_type(item, '$.barcode') = 'VARCHAR' THEN json_extract_string(item, '$.barcode') END AS barcode,
    CASE WHEN json_type(item, '$.description') IS NULL THEN 'ITEM NOT FOUND' WHEN json_type(item, '$.description') = 'VARCHAR' THEN json_extract_string(item, '$.description') END AS description,
    CASE WHEN json_type(item, '$.finalPrice') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(item, '$.finalPrice') AS DECIMAL(38,10))
         WHEN json_type(item, '$.finalPrice') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(item, '$.finalPrice')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(item, '$.finalPrice')) AS DECIMAL(38,10)) END AS finalPrice,
    CASE WHEN json_type(item, '$.itemPrice') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(item, '$.itemPrice') AS DECIMAL(38,10))
         WHEN json_type(item, '$.itemPrice') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(item, '$.itemPrice')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(item, '$.itemPrice')) AS DECIMAL(38,10)) END AS itemPrice,
    CASE WHEN json_type(item, '$.quantityPurchased') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(item, '$.quantityPurchased') AS DECIMAL(38,10))
         WHEN json_type(item, '$.quantityPurchased') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(item, '$.quantityPurchased')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(item, '$.quantityPurchased')) AS DECIMAL(38,10)) END AS quantityPurchased,
    CASE WHEN json_type(item, '$.partnerItemId') = 'VARCHAR' THEN json_extract_string(item, '$.partnerItemId') END AS partnerItemId
  FROM item_values),
current_states AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY _id ORDER BY modifyDate DESC NULLS LAST, exported_at DESC, doc DESC) AS rn
    FROM clean_receipts_x) WHERE rn = 1),
current_item_slots AS (
  SELECT _id AS receipt_id, doc,
         unnest(range(CASE WHEN json_type(doc, '$.rewardsReceiptItemList') = 'ARRAY'
                           THEN CAST(json_array_length(doc, '$.rewardsReceiptItemList') AS BIGINT) ELSE 0 END)) AS item_pos
  FROM current_states),
current_items AS (
  SELECT receipt_id, CAST(item_pos AS INTEGER) AS item_pos,
         json_extract(doc, '$.rewardsReceiptItemList[' || item_pos || ']') AS item
  FROM current_item_slots),
fct_receipts AS (
  SELECT _id AS receipt_id,
    make_timestamp(CAST(floor((epoch_us(createDate) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS create_date,
    make_timestamp(CAST(floor((epoch_us(dateScanned) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS date_scanned,
    make_timestamp(CAST(floor((epoch_us(finishedDate) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS finished_date,
    make_timestamp(CAST(floor((epoch_us(modifyDate) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS modify_date,
    make_timestamp(CAST(floor((epoch_us(pointsAwardedDate) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS points_awarded_date,
    make_timestamp(CAST(floor((epoch_us(purchaseDate) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS purchase_date,
    TRY_CAST(round(bonusPointsEarned, 0) AS INTEGER) AS bonus_points_earned,
    TRY_CAST(round(pointsEarned, 0) AS INTEGER) AS points_earned,
    TRY_CAST(round(purchasedItemCount, 0) AS INTEGER) AS purchased_item_count,
    TRY_CAST(round(totalSpent, 2) AS DECIMAL(10,2)) AS total_spent,
    CASE WHEN rewardsReceiptStatus = 'FINISHED' THEN 'ACCEPTED' ELSE rewardsReceiptStatus END AS rewards_receipt_status,
    userId AS user_id,
    bonusPointsEarnedReason AS bonus_points_earned_reason
  FROM current_states),
current_items_x AS (
  SELECT receipt_id, item_pos,
    CASE WHEN json_type(item, '$.barcode') = 'VARCHAR' THEN json_extract_string(item, '$.barcode') END AS barcode,
    CASE WHEN json_type(item, '$.description') IS NULL THEN 'ITEM NOT FOUND' WHEN json_type(item, '$.description') = 'VARCHAR' THEN json_extract_string(item, '$.description') END AS description,
    CASE WHEN json_type(item, '$.finalPrice') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(item, '$.finalPrice') AS DECIMAL(38,10))
         WHEN json_type(item, '$.finalPrice') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(item, '$.finalPrice')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(item, '$.finalPrice')) AS DECIMAL(38,10)) END AS finalPrice,
    CASE WHEN json_type(item, '$.itemPrice') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(item, '$.itemPrice') AS DECIMAL(38,10))
         WHEN json_type(item, '$.itemPrice') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(item, '$.itemPrice')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(item, '$.itemPrice')) AS DECIMAL(38,10)) END AS itemPrice,
    CASE WHEN json_type(item, '$.quantityPurchased') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN TRY_CAST(json_extract_string(item, '$.quantityPurchased') AS DECIMAL(38,10))
         WHEN json_type(item, '$.quantityPurchased') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(item, '$.quantityPurchased')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(json_extract_string(item, '$.quantityPurchased')) AS DECIMAL(38,10)) END AS quantityPurchased,
    CASE WHEN json_type(item, '$.partnerItemId') = 'VARCHAR' THEN json_extract_string(item, '$.partnerItemId') END AS partnerItemId
  FROM current_items),
fct_items AS (
  SELECT receipt_id || ':' || CAST(item_pos AS VARCHAR) AS item_id, receipt_id, item_pos, barcode, description,
    TRY_CAST(round(finalPrice, 2) AS DECIMAL(10,2)) AS final_price,
    TRY_CAST(round(itemPrice, 2) AS DECIMAL(10,2)) AS item_price,
    TRY_CAST(round(quantityPurchased, 0) AS INTEGER) AS quantity_purchased,
    CASE WHEN regexp_matches(trim(partnerItemId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(partnerItemId) AS INTEGER) END AS partner_item_id
  FROM current_items_x),
clean_users_x AS (
  SELECT exported_at, doc, json_extract_string(doc, '$._id."$oid"') AS _id,
    CASE WHEN json_type(doc, '$.createdDate."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract_string(doc, '$.createdDate."$date"') AS DOUBLE) AS BIGINT) * 1000) END AS createdDate,
    CASE WHEN json_type(doc, '$.lastLogin."$date"') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','UHUGEINT') THEN make_timestamp(CAST(CAST(json_extract_string(doc, '$.lastLogin."$date"') AS DOUBLE) AS BIGINT) * 1000) END AS lastLogin,
    CASE WHEN json_type(doc, '$.state') IS NULL THEN 'UNKNOWN' WHEN json_type(doc, '$.state') = 'VARCHAR' THEN json_extract_string(doc, '$.state') END AS state,
    'CONSUMER' AS role,
    CASE WHEN json_type(doc, '$.active') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.active') AS BOOLEAN) END AS active
  FROM user_valid),
dim_users AS (
  SELECT DISTINCT _id AS user_id, make_timestamp(CAST(floor((epoch_us(createdDate) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS created_date,
    make_timestamp(CAST(floor((epoch_us(lastLogin) + 500000) / 1000000.0) AS BIGINT) * 1000000) AS last_login,
    state, role, active
  FROM clean_users_x)
