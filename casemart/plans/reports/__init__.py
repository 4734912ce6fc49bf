"""Dashboard reports. Names are matched exactly, and ties are broken by name in code point order."""
