SELECT ranking_id, line_no, ranked_name, resolved AS feature, longest_match, resolution FROM resolved_names
