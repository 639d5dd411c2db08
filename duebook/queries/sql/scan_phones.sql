SELECT * FROM {delivered_phones}
