SELECT * FROM @variant_quota
