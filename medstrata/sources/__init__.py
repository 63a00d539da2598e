"""Reading sources and writing layers: schemas, declared sources, catalog layers."""
