"""Rating analytics on Spark.

Loads a user-movie rating archive and its catalog, profiles them, cuts
reproducible stratified hold-out sets, derives time-bin and daily-frequency
features, and fits, tunes and compares additive-effects rating models, all as
DataFrame jobs that scale with the archive.
"""

__version__ = "0.1.0"
