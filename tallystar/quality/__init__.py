"""Data-quality reports on the drop folder, the feeds, the store and the star schema."""
