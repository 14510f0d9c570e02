"""End-to-end analyses and jobs built from the sources and operators."""
