"""Spark-native feature engineering, win-probability modelling and evaluation
for head-to-head game results.

The library turns tables of games, seeds and team listings into per-team,
per-season features, builds labelled matchup tables, fits and backtests a
logistic win-probability model in season order, and scores whole tables of
requested matchups and held-out tournaments. Every step is a DataFrame
transformation that Spark plans, partitions and shuffles; the only driver-side
work is solving small fixed-size linear systems while fitting the model.

Modules:

* ``bracketry.schemas`` - declared table schemas and column names.
* ``bracketry.sources`` - loading tables by column name, CSV reading, sinks.
* ``bracketry.functions`` - column expressions shared by the operators.
* ``bracketry.operators`` - DataFrame-to-DataFrame operators.
* ``bracketry.plans`` - whole jobs and the named queries built from operators.
* ``bracketry.streaming`` - Structured Streaming versions of the scoring and
  record-keeping jobs.
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming"]
