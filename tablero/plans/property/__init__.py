"""Reports over properties to let."""
