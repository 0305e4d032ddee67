-- over: marketplace model
SELECT * FROM category_translation
