SELECT * FROM fct_items
