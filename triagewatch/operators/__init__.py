"""DataFrame -> DataFrame operators of the fatigue analytics."""
