"""Generic, lazy DataFrame operators. Only gates (``require``) and sinks run actions."""
