SELECT * FROM {contacts}
