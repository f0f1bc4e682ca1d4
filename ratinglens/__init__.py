"""ratinglens: ratings analytics and recommendation on Spark DataFrames.

The library cleans a movie-rating log and catalog, profiles them, builds
popularity charts, finds similar movies, and recommends unseen movies to
every user through content profiles, neighbourhood collaborative filtering
and matrix factorisation, with cross-validation and parameter search.
Every operator takes and returns DataFrames; nothing is collected whole.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
