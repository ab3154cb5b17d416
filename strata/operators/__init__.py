"""DataFrame-to-DataFrame operators of the directory pipeline and its reports."""
