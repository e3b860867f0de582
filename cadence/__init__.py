"""cadence: a Spark-native warehouse for music-listening data.

The package loads an app's JSON activity log and song catalog into typed
staging tables, derives a star schema of song plays, users, songs, artists
and calendar seconds, stores it in a join-friendly layout, and answers
listening questions over it with DataFrame and Spark SQL plans.

Layers:

* ``cadence.sources``   -- readers for the input tables, JSON loaders, table store
* ``cadence.functions`` -- column expressions (time, text)
* ``cadence.operators`` -- reusable DataFrame -> DataFrame building blocks
* ``cadence.plans``     -- the jobs: star builders, loads, reports, models
* ``cadence.streaming`` -- Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
