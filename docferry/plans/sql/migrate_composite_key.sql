SELECT * EXCLUDE (scores, fees, card) REPLACE (timezone('UTC', localat) AS localat)
FROM payment_docs
WHERE accountid IS NOT NULL AND entryno IS NOT NULL
QUALIFY _id = min(_id) OVER (PARTITION BY accountid, entryno)
