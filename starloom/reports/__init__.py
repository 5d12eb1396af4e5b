"""Read-only reports over staged data and the star schema."""
