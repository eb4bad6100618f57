"""Reading and writing tables, the raw archive and the landing listing."""
