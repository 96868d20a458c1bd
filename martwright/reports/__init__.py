"""Sales, customer and inventory reports built on the star schema."""
