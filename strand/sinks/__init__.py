"""Writers.  Every writer refuses an existing path unless told otherwise."""
