"""Jobs that load the shop's price list, name its products and validate it."""
