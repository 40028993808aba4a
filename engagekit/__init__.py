"""engagekit: Spark jobs over content-card engagement feeds.

The library lands five event feeds (card sends, impressions, clicks,
purchases and custom events) as raw tables, rolls them up into per-user
activity counts, scores campaigns by the distinct users they reach, and
profiles the inputs and results. Every step is a Spark DataFrame plan;
the modules are grouped as:

* ``sources``   - feed specifications, readers, the table catalog layers
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - end-to-end jobs that read, write and report
* ``streaming`` - Structured Streaming versions of the rollups
"""

__all__ = ["config", "sources", "functions", "operators", "plans", "streaming"]
