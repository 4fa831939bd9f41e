"""Reports, views, aggregates and whole-warehouse jobs built on the operators."""
