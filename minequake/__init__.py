"""minequake: seismic monitoring for underground mines, written as Spark jobs.

The package turns sensor waveforms, trigger logs, event catalogs, production
logs and excavation surveys into catalogs, located blasts, reports and alerts.
Every operator is a plain function from DataFrames to a DataFrame, so it runs
unchanged on a laptop session or a large cluster.

Layout
------
functions   Column-in, Column-out helpers (time formats, heading keys, geometry).
sources     Readers and writers: catalog scans, exports, snapshots, file formats.
operators   The computations: events, catalog upkeep, production cycles, blast
            placement, waveforms, detection, clustering, grids and alerts.
plans       Jobs that read a folder of tables and run one operator chain.
streaming   Structured Streaming versions of the live feeds.
"""

SITE_TZ = "+08:00"
"""Mine site clock (UTC+08:00)."""

__all__ = ["SITE_TZ"]
