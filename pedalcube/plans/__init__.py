"""The trip, station, report and audit dataflows, as DataFrame functions."""
