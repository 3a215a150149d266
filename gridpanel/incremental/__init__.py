"""Tables that are updated incrementally with each batch, without recomputing their history."""
