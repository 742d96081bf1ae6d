"""Lazy DataFrame transformations that define the warehouse tables without writing them."""
