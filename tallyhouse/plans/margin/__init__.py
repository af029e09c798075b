"""Reports on margin held by clearing houses, and checks on the firms that post it."""
