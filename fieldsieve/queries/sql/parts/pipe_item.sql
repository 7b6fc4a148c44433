-- A regular expression for one trimmed item of a pipe list.
'[^|\s\p{Z}](?:[^|]*[^|\s\p{Z}])?'
