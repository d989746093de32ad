"""DataFrame-to-DataFrame building blocks.

* ``lines``     per-line columns, one row per line_id, well-formedness checks
* ``counting``  counts per key, keyword occurrences, totals attached to rows
* ``ranking``   tie-keeping top-N, global positions, materializing shared intermediates
* ``sessions``  per-user sessions, split into time buckets so no user fills a task
* ``pairs``     keyword pairs found together, with a-priori pruning
* ``records``   record checks, typed records and the quarantine
* ``graph``     connected components and PageRank by repeated joins
"""
