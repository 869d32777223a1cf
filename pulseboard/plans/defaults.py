"""Default run parameters of the ``run_*`` entry points.

A scheduler passes ``as_of`` explicitly; these defaults describe the standard run over the
event span the jobs are demonstrated on (2024-05-06 .. 2024-06-09).
"""

# Daily jobs run at 10:00 and report on the previous UTC day.
DAILY_AS_OF = "2024-06-10 10:00:00"
# The 15-minute jobs (alerts, intraday dashboard) run late in the last day of data.
LIVE_AS_OF = "2024-06-09 23:50:00"
# A run of the 15-minute alerts at which a metric fires, for the chart that goes with it.
CHART_AS_OF = "2024-06-06 20:15:00"
# A/B experiment window and arms.
AB_DAYS = ("2024-05-20", "2024-05-26")
AB_ARMS = (1, 2)
# A/A check window and arms.
AA_DAYS = ("2024-05-13", "2024-05-19")
AA_ARMS = (2, 3)
# Arms of the four-group experiment.
ALL_ARMS = (0, 1, 2, 3)
# Seed of the resampling jobs.
SEED = 7
