"""Target warehouses whose tables support direct appends and staged, atomic commits."""
