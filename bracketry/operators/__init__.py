"""DataFrame-to-DataFrame operators.

* ``features`` - team-game rows and the team-season feature table.
* ``matchups`` - oriented tournament games, differences, names, training table.
* ``quality`` - data-quality checks returning their violations.
* ``profile`` - row counts, season spans and distinct-team estimates.
* ``model`` - the standardised L2 logistic win model and its storage.
* ``backtest`` - walk-forward evaluation in season order and metrics.
* ``resolve`` - team references to IDs, and name suggestions.
* ``scoring`` - scoring requested matchups and deciding winners.
* ``holdout`` - scoring a held-out season and summarising it.
"""
