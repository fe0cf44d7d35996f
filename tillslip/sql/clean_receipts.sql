SELECT _id, createDate, dateScanned, finishedDate, modifyDate, pointsAwardedDate,
       purchaseDate, bonusPointsEarned, pointsEarned, purchasedItemCount, totalSpent,
       rewardsReceiptStatus, userId, bonusPointsEarnedReason
FROM clean_receipts_x
