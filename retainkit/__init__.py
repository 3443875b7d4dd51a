"""retainkit: customer retention analytics as Spark DataFrame jobs.

From subscriber exports, shop invoice lines and a randomized e-mail campaign the
package builds recency / frequency / monetary profiles, clusters customers into
segments, trains and evaluates churn models, estimates lifetime value, recommends
a retention action per customer and measures who a campaign actually persuades.

Layout:

* ``functions``  - column expressions (cleaning rules, value and tier formulas)
* ``operators``  - DataFrame -> DataFrame building blocks (roll-ups, ranks,
  splits, features, models, metrics, targeting)
* ``sources``    - readers and writers (parquet tables, CSV, workbooks, JSON)
* ``plans``      - end-to-end domain jobs, summaries and the multi-domain run
* ``streaming``  - Structured Streaming versions of the invoice jobs
"""

__version__ = "0.1.0"
