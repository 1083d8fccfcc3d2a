"""Selection of items to fetch from the site and publish."""
