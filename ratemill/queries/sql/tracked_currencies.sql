select currency_id, currency from currencies where is_active and not is_reference
