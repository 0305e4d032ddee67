-- over: marketplace model
SELECT * FROM zip_prefixes
