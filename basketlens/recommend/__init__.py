"""Generation and evaluation of product recommendations for the shop's pages."""
