"""DataFrame-to-DataFrame steps of the load and its reports.

``ingest`` parses feed lines; ``records`` conforms, enriches and routes
staging rows; ``constraints`` checks declared target rules; ``dedupe``,
``quality``, ``reports``, ``delivery`` and ``identity`` build the reports.
"""
