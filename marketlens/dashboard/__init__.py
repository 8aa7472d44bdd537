"""Tables for the four dashboard pages, their individual visuals and the named measures."""
