"""Analytics implemented as DataFrame transformations. `lines` always refers to billing lines."""
