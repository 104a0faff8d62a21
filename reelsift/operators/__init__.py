"""DataFrame -> DataFrame operators; batch and streaming jobs share them."""
