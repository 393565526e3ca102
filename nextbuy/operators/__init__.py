"""DataFrame-to-DataFrame operators of the recommender and the profiles."""
