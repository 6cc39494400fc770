"""Jobs that read competitors' prices and compare them with the shop's."""
