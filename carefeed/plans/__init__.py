"""Jobs and named reports.

``jobs``, ``resumable`` and ``merge`` hold the load jobs with explicit
storage locations. ``feed``, ``staging``, ``countries``, ``delivery`` and
``loads`` hold the named reports and job runs as functions of a session and
a folder of input tables, each beside the DuckDB SQL it is tested against.
"""
