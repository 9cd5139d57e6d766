"""Whole jobs. Each public function takes a session and the folder holding the raw logs
(``product_viewed``, ``adds_to_cart``, ``adds_to_wishlist``, ``wishlist_to_cart`` and
``order_completed``, one Parquet table each) and returns its result as a DataFrame. Jobs that
publish files or tables write them under ``shoprank.session.output_root`` unless given a path."""
