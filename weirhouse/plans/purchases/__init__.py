"""Purchase history (the agg layer) and the sales and stock reports built on it."""
