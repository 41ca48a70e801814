select pack_id, max(version) + 1 as next_version from pack_versions group by pack_id
