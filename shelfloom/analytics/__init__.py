"""Reports on the crawl and the stored catalog, implemented as DataFrame transformations."""
