"""Jobs that build the catalogue and the product store from the shop's own pages."""
