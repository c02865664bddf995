"""DataFrame transformations from raw text lines to fact rows, without any I/O."""
