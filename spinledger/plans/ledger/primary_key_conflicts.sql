SELECT *, differing = '' AS is_identical FROM key_repeats
