"""Next-day purchase prediction from a shop's behaviour log, on Spark.

From a log of views, favourites, cart adds and purchases the library builds sliding-window
features and labels per (user, item) pair, balances the classes, fits boosted trees per
window, tunes an F1 threshold, and combines the model's picks with a last-day cart rule to list
the target pairs likely to buy tomorrow. It also profiles activity by hour of day and summarises
score distributions, in batch and as streams.
"""

__version__ = "0.1.0"
