"""matchday: a Spark-native warehouse for football tournament data.

Load tournaments, teams, stadiums, players, matches and goals, check their
keys, build the per-player, per-team and per-tournament marts, and answer the
reports and analyses built on them, as DataFrame jobs that run the same way on
a laptop or a cluster.
"""

__version__ = "0.1.0"
