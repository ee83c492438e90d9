-- The columns of the eight tables by position: i is an id, d a decimal, t a time and s text.
SELECT table_name, len(names) AS width, generate_subscripts(names, 1) AS position,
       unnest(names) AS column_name, unnest(string_split(kinds, ' ')) AS kind
FROM (VALUES
    ('personal_data', 'i s s s s', ['customer_id', 'customer_name', 'customer_surname',
                                    'customer_primary_email', 'customer_primary_phone']),
    ('cards', 'i i', ['customer_card_id', 'customer_id']),
    ('groups_sku', 'i s', ['group_id', 'group_name']),
    ('sku', 'i s i', ['sku_id', 'sku_name', 'group_id']),
    ('stores', 'i i d d', ['transaction_store_id', 'sku_id', 'sku_purchase_price',
                           'sku_retail_price']),
    ('checks', 'i i d d d d', ['transaction_id', 'sku_id', 'sku_amount', 'sku_summ',
                               'sku_summ_paid', 'sku_discount']),
    ('card_transactions', 'i i d t i', ['transaction_id', 'customer_card_id', 'transaction_summ',
                                        'transaction_datetime', 'transaction_store_id']),
    ('date_of_analysis_formation', 't', ['analysis_formation'])
) AS declared (table_name, kinds, names)
