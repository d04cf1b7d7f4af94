"""Models that learn baseline behaviour, so that monitors need fewer manual thresholds."""
