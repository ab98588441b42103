-- Merchant category codes at which a debit counts as high-risk.
SELECT unnest([
  4814, 4816, 4899, 4900, 5331, 5521, 5541, 5599, 5735, 5931, 5933, 5944,
  5967, 5993, 6010, 6011, 6012, 6051, 7273, 7311, 7394, 7993, 7994
]) AS merchant_category_code
