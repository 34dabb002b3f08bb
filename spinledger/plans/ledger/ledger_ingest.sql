SELECT * EXCLUDE (held_by) FROM key_holders
