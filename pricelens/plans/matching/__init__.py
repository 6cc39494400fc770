"""Jobs that match competitor items to the shop's products."""
