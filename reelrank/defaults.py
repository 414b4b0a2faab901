"""Default settings for the service, used by jobs as keyword argument defaults."""

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0

# A rating of this many stars or more means that the user liked the film.
LIKED_RATING_THRESHOLD = 4.0

# Percentiles of the rating history at which the validation and test periods start.
SPLIT_PERCENTILES = (60, 80)

# Neighbors per film, films per recommendation list, and minimum ratings for a film to be listed.
NEIGHBOR_COUNT = 10
RECOMMENDATION_COUNT = 25
MIN_SUPPORT = 25

SEED = 42
