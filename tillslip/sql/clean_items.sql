SELECT receipt_id, item_pos, barcode, description, finalPrice, itemPrice,
       quantityPurchased, partnerItemId
FROM clean_items_x
