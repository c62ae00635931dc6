"""Reading the feeds, typing them, and writing results."""
