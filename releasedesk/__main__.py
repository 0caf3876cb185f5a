from releasedesk.cli import main

raise SystemExit(main())
