"""Jobs that apply change feeds and re-sent files to stored tables."""
