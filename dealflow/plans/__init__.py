"""The named queries and jobs; each is a function of (spark, root) where root
is the folder holding the warehouse tables."""
