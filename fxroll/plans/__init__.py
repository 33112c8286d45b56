"""Named queries: one function of (session, tables folder) per report or job."""
