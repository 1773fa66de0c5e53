"""labtrail: laboratory pipeline reporting on Spark.

Reports over a sequencing lab's event log and warehouse: when each sample
reached each lab stage, how far each stock plate has progressed, and how each
sequencing lane's cost is shared among studies.  Everything is expressed with
the DataFrame API so Catalyst can prune, push down and re-plan it at any scale.
"""

from labtrail.config import DEFAULT_AS_OF, LOOKBACK_YEARS, SAMPLE_STAGES

__all__ = ["DEFAULT_AS_OF", "LOOKBACK_YEARS", "SAMPLE_STAGES"]
