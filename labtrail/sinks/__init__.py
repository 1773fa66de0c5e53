"""Publishing: versioned snapshots, the refresh audit log, key checks and exports."""

__all__ = []
